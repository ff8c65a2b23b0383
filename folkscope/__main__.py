from folkscope.cli import main

main()
